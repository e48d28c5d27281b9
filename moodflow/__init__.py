"""moodflow: a Spark-native sentiment pipeline for short social-media posts.

The package reads labelled post exports and pretrained word vectors, cleans and
tags the text, builds vocabularies and embedding features, trains and scores a
perceptron and a convolutional classifier, and reports evaluation metrics. Every
step is a DataFrame operator, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  - Column expressions (text rules, stemming, metric helpers).
* ``sources``    - typed readers for post exports, vector files and model weights.
* ``operators``  - DataFrame -> DataFrame building blocks (labels, ordering,
  vocabulary, features, scoring, evaluation, training, reports).
* ``plans``      - whole jobs over a folder of tables, one function per job.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
