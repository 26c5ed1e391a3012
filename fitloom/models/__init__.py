"""Model fitting and scoring. Rows stay on the executors; only model-sized aggregates are collected to the driver."""
