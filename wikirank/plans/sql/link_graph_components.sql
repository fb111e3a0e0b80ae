SELECT l.title, l.component, s.component_size
FROM (SELECT title, min(comp) AS component FROM reach GROUP BY title) l
JOIN (SELECT component, count(*)::BIGINT AS component_size
      FROM (SELECT title, min(comp) AS component FROM reach GROUP BY title) GROUP BY component) s
ON s.component = l.component
