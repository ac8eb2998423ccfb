"""segscope: customer segmentation for a subscription video service, on Spark.

The library joins viewing behaviour with customer profiles, cleans the result
(first line per customer, numeric coercion, exact-median imputation, IQR
clipping) with a data-quality report, standardises the features, chooses the
number of segments and fits k-means, projects customers with PCA, audits the
segments with a Ward challenger, a random forest and a depth-3 tree, profiles
each segment with a recommended action, and scores new customers in batch or
as a stream.  Everything runs as DataFrame / MLlib work; only bounded
statistics (medians, fences, model parameters) reach the Spark driver.
"""

__all__ = ["schema"]
