"""hopscope: reachability analysis of follower graphs on Spark.

Given who follows whom, hopscope computes how many hops a post by one user
needs to reach every other user, and the jobs around that search: loading
edge-list text, saving and resuming round-by-round search state, applying
follow and unfollow events, and reporting on the network's shape.

Packages:

* ``hopscope.sources`` - readers and writers of edge text, saved search state
  and result text;
* ``hopscope.functions`` - column expressions (colours, id parsing, digests);
* ``hopscope.operators`` - DataFrame-to-DataFrame building blocks, with the
  breadth-first search loop at their centre;
* ``hopscope.plans`` - the jobs, each a function of ``(spark, data_dir)``;
* ``hopscope.streaming`` - the follow-event feed as a Structured Streaming job.
"""

__version__ = "0.1.0"
