"""The co-star graph, in which two actors are connected by an edge if they share a movie.

A cast of k actors implies k * (k - 1) / 2 edges. Unless those pairs are the requested output, the
algorithms here pass messages over the bipartite actor-movie graph instead, at O(k) cost per movie.

Every iteration checkpoints its state to the shared folder, so losing an executor requires
recomputing at most one step.
"""
