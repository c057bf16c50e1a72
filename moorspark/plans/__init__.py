"""Whole jobs composed from the operators: re-sampling, resume and the batch run."""
