SELECT seq, email, rendimiento, feedback_ultimo_mes, fecha_ultima_evaluacion FROM evaluaciones
