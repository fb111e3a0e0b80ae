SELECT src, dst, edges FROM edges
