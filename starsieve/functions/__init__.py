"""Column expressions and the per-image pixel kernels used inside Arrow batches."""
