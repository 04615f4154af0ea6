SELECT * FROM evaluaciones WHERE FILLED(email)
