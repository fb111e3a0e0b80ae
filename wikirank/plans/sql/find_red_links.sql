SELECT src, dst, links FROM red
