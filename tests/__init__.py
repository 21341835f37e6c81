"""Default to one BLAS thread: the brute-force references solve small systems, so more only compete with Spark."""

import os

os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
