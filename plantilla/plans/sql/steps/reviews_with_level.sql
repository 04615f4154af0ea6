SELECT *, rendimiento AS nivel_rendimiento FROM evaluaciones
