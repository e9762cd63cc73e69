"""Return-risk models, trained and applied with Spark ML."""
