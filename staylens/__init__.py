"""Hospital readmission analytics on Apache Spark: from raw admissions files to rates, risk models and alerts."""
