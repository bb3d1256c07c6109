"""Jobs that train models on earlier seasons and evaluate them on later ones.

Training is distributed and produces a small set of parameters, which are saved as JSON in the
warehouse and applied as native Spark expressions, so scoring needs no Python worker.
"""
