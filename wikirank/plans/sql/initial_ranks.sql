SELECT title, rank FROM r0
