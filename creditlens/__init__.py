"""creditlens: credit-risk analytics on Spark.

Loan applications and their bureau, previous-loan, instalment, point-of-sale and
card histories are rolled up to one feature row per applicant, profiled,
screened, encoded, used to train default classifiers on imbalanced data, and
scored with per-applicant explanations. Everything is expressed as DataFrame
operations and Spark ML stages so that the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
