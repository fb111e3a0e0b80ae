SELECT title, out_degree FROM outdeg
