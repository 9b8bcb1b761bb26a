"""dwellgrid: stay-point and stay-region mining of GPS trajectories on Spark.

Raw GPS fixes become stay points (places where a user stayed within a radius
for a minimum time), stay points are placed on a world grid, and dense
neighbouring grid cells are clustered into stay regions.  Every step is a
DataFrame transformation; see README.md for the job catalogue.
"""

import sys

from pyspark import cloudpickle

from dwellgrid.params import DEFAULT, Params

# The few Pandas-backed steps run their functions on Python workers, which need
# not have this package installed: ship those functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Params", "DEFAULT"]
