-- uses: memberships
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY proyecto) AS team_size FROM memberships)
SELECT a.proyecto AS proyecto_a, b.proyecto AS proyecto_b, count(*) AS n_shared,
       n_shared / (a.team_size + b.team_size - n_shared) AS jaccard
FROM sized a JOIN sized b ON a.email = b.email AND a.proyecto < b.proyecto
GROUP BY a.proyecto, b.proyecto, a.team_size, b.team_size HAVING n_shared >= 3
