"""DataFrame operators: parsing, graph, ranking, reports, checks and estimates."""
