"""Reusable DataFrame transformations.

Conventions shared by all operators:

* A *scored DataFrame* has ``actual_target`` (0 or 1) and ``predicted_probability`` (0 to 1).
  Operators do not validate this; ``contracts.enforce_score_contract`` does.
* ``by`` names grouping columns, such as a model or a subgroup. All groups are processed in the same
  pass, null is a valid group key, and group sizes may be heavily skewed.
* ``id_column`` is unique within a group and breaks ties, so results never depend on partitioning.
* A log may contain exact duplicate rows. Counting operators take ``once_per``, the id column to
  deduplicate on. Those that already have an ``id_column`` take ``has_copies``. Both options
  deduplicate more cheaply than calling ``distinct`` first.
* ``sample_from`` is an optional cheaper DataFrame with a similar distribution, such as a log before
  a join. It is sampled to balance partitions and has no effect on the result.
"""
