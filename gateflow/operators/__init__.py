"""DataFrame -> DataFrame operators: buckets, panels, windows, lanes, history, graph, baselines, models."""
