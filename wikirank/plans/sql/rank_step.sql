SELECT title, rank FROM r1
