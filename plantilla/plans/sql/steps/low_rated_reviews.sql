SELECT * FROM evaluaciones WHERE rendimiento = 'Bajo'
