"""claimflow: claims-to-cohort analytics on Apache Spark.

Raw enrollment, claim and drug-event files are loaded as text, typed,
checked by data-quality rules, and turned into a new-diagnosis study cohort
with comorbidity scores, one-year outcomes and summary reports. Every
operator is a lazy DataFrame transformation built from Spark SQL built-ins.
"""

__version__ = "0.1.0"
