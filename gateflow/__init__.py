"""gateflow: passenger-flow panels, features and forecasts for a metro network, on Spark.

Raw gate taps are rolled up into a gap-free station x time-bucket panel; lag, rolling,
exponentially weighted, seasonal and graph-neighbour features are derived from it; boosted
trees trained on week-over-week and day-over-day views forecast every station's entries and
exits per slot of a target day, and the two views are blended.
"""

from gateflow.config import FlowConfig

__all__ = ["FlowConfig"]
