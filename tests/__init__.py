import os

# The brute-force fits multiply small matrices, so extra BLAS threads only compete with Spark.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
