"""Guest-visit analytics on Spark.

DataFrame operators and jobs that turn a restaurant group's booking export,
point-of-sale tickets and ticket lines into a per-booking visit fact, guest and
booking views, segmentation reports, guest clusters and a repeat-guest model.
"""

__version__ = "0.1.0"
