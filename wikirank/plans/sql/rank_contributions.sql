SELECT e.src, e.dst, e.edges, r.rank / o.out_degree AS contribution
FROM edges e JOIN r0 r ON r.title = e.src JOIN outdeg o ON o.title = e.src
