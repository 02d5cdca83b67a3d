"""NumPy kernels that run inside Spark tasks on the bounded-size tiles built by ``similarity``."""
