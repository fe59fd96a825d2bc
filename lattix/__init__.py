"""lattix: explanation tables of a yes/no outcome, built on Spark.

Given categorical features and a 0/1 outcome (such as a model's false
negatives), lattix mines a short list of readable, possibly overlapping
patterns (``room=1, light=0, motion=*``) chosen by information gain, fits
their weights by iterative scaling, and reports each pattern's support,
outcome rate and the divergence left unexplained.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Python functions that run inside tasks (the weight fit) ship by value, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["explain", "Settings"]


def __getattr__(name):
    if name == "explain":
        from lattix.plans.explain import explain

        return explain
    if name == "Settings":
        from lattix.plans.train import Settings

        return Settings
    raise AttributeError(name)
