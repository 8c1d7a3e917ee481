"""coursepulse: early prediction of course outcomes from learner activity, on Spark.

From enrolment, click-log and assessment tables and a cutoff day it builds one
point-in-time feature row per enrolment, fits preprocessing and classifiers with
Spark MLlib, and evaluates them by stratified cross-validation, per-class
precision and recall, and pairwise ROC AUC.
"""

__version__ = "0.1.0"
