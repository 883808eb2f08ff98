"""DataFrame transformations shared by the batch and streaming jobs.

The generic modules (``timeline``, ``joins``, ``cooldown``, ``ranges``, ``paging``, ``graph``,
``hierarchy``, ``merge``) handle data skew: one product, variant or user can account for a third of a
table. They give exact results without sending a hot key to a single task. The other modules
implement business logic.
"""
