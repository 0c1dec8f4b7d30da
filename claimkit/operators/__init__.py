"""Generic row, profiling, report, sketch, graph and model operators."""
