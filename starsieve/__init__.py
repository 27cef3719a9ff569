"""starsieve: distributed profiling and ML data preparation for sky-survey tables and images.

Every operator is a Spark job over DataFrames: catalogue profiling and cleaning, reproducible
train/test splits and standardisation, morphology label roll-ups, and per-image segmentation
kernels (Otsu threshold, 8-connected regions, masking and cropping) that run inside Arrow
batches on the executors.
"""

__version__ = "0.1.0"
