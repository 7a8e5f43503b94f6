"""Models trained on warehouse data, each with an out-of-sample evaluation metric.

Training is distributed. A fitted model is a small dataclass of parameters, which is saved as JSON with the
results and applied as a plain column expression.
"""

# Fitted weights are rounded to this many decimal places so that they do not depend on task completion order.
WEIGHT_PLACES = 6
