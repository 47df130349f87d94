"""netsift: network-flow analytics and intrusion detection on Spark.

Packet captures become bidirectional flows; flows get fan-in/fan-out counts
over a sliding time window, ground-truth labels, scaled features and
rule-based alerts; detectors (k-nearest neighbours, Naive Bayes, random
forest, isolation forest) are trained, tuned and evaluated as Spark jobs.
"""

__version__ = "0.1.0"
