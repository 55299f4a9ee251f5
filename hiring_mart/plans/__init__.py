"""Table pipelines and reports built on the operators."""
