"""wikirank: wiki dumps to a ranked link graph, as PySpark DataFrame jobs."""
