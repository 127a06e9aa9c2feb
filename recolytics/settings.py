"""Default parameters of the recommendation jobs.

Every operator takes these as arguments; the values here are the defaults the
end-to-end job uses.
"""

from __future__ import annotations

# Validation cut-off: history before it, validation labels from it on.
VALIDATION_CUTOFF = "2017-09-18 00:00:00"
# Test cut-off: events starting on or after it are the candidates to recommend.
TEST_CUTOFF = "2017-09-24 00:00:00"

# Share of the log, by position in time, that forms the history of a training set.
HISTORY_RATIO = 0.8

# Number of recommendations per member and the depth of the NDCG report.
TOP_K = 20

# Ridge penalties tried by the tuning step, and the lower grid of the graded validation.
ALPHA_GRID = (5.0, 6.0, 7.0, 8.0, 9.0)
GRADED_ALPHA_GRID = (3.0, 3.5, 4.0, 4.5, 5.0)
CV_FOLDS = 3

# Matrix factorization: latent rank, passes and penalty per rating.
MF_RANK = 2
MF_PASSES = 10
MF_PENALTY = 0.01
# Range that the labels of a damped factorization keep to, around the ratings 1 to 3.
LABEL_BOUNDS = (0.5, 3.5)

# Percentile of summed action weight an event needs to count as popular.
POPULAR_PERCENTILE = 0.9

# Action type of an application; 1 is a view and 2 a bookmark.
APPLICATION = 3

# Gender text encoded as 0; anything else, null included, is 1.
FEMALE = "女性"
# Residence given to members without one.
DEFAULT_RESIDENCE = "東京都"
# Region given to any prefecture the lookup table does not list.
DEFAULT_REGION = "九州"

# Upper bounds of grades 0, 1 and 2 when a score is mapped to a 0..3 relevance grade.
GRADE_THRESHOLDS = (0.5, 1.5, 2.5)

# Seed of the member sample and of the factorization's random start.
SEED = 42

# Largest lookup or vocabulary table that may be broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000
# Largest number of values in a table that is broadcast to be paired with every member.
MAX_BROADCAST_CELLS = 4_000_000
