"""NumPy kernels for the few per-shape operations that Spark SQL cannot express.

Each kernel is vectorized over the shapes in one Arrow batch. Operations across shapes (neighbour
search, overlaps, distances, tiling) are implemented as Spark jobs in ``claimbook.operators``.
"""
