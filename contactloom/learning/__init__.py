"""Models for imputation, prediction and clustering. Training runs on Spark."""
