SELECT title, rank FROM r8 WHERE rank >= 5.0::DOUBLE / (SELECT n FROM n)
