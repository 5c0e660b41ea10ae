"""DataFrame operators: reshaping, ranking, aggregation, graph, item and model building blocks."""
