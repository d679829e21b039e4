"""optsense: daily option-market sentiment, features, regimes and models on Spark.

Operators live in ``optsense.operators``; ready-made queries over a data folder in
``optsense.plans.catalog``; end-to-end jobs in ``optsense.plans.jobs``; streams in
``optsense.streaming``. Run ``python -m optsense --help`` for the command line.
"""

__version__ = "0.1.0"
