"""Whole jobs built from the operators: the pipeline, reports, analytics and table maintenance."""
