"""Convert probabilities to predicted labels and user-facing verdict messages."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.5


class VerdictTemplates(NamedTuple):
    """Printf-style verdict templates; `%s` is the percentage probability of a positive result."""

    high: str
    low: str


SHORT_TEMPLATES = VerdictTemplates("High Likelihood (%s%%)", "Low Likelihood (%s%%)")
ADVICE_TEMPLATES = VerdictTemplates(
    "High Likelihood (%s%%). Stay at home, get tested and seek medical advice.",
    "Low Likelihood (%s%%). Keep watching for symptoms.",
)
_UNTRAINED_WARNING = "The model has seen no cases, so this says nothing."


def get_advice_templates(training_cases: int) -> VerdictTemplates:
    """Return templates with advice, or with a warning instead if there were no training cases."""
    return (
        ADVICE_TEMPLATES
        if training_cases
        else VerdictTemplates(
            *[f"{template}. {_UNTRAINED_WARNING}" for template in SHORT_TEMPLATES]
        )
    )


def predict_label(probability: Column, threshold: float = THRESHOLD) -> Column:
    """Return 1 if the probability is at or above the threshold and 0 if it is below."""
    return (probability >= threshold).cast("int")


def to_percent(probability: Column) -> Column:
    """Convert a probability to a percentage."""
    return probability * 100


def format_verdict(
    prediction: Column,
    probability: Column,
    templates: VerdictTemplates = SHORT_TEMPLATES,
) -> Column:
    """Format the verdict message, or return null if the prediction is null.

    `format_number` applies half-even rounding to the double's exact value, so 6.25 is formatted
    as 6.2; a `%.1f` in the template would give 6.3.
    """
    formatted_percent = F.format_number(F.abs(to_percent(probability)), 1)
    high_message, low_message = (
        F.format_string(template, formatted_percent) for template in templates
    )
    return F.when(prediction == 1, high_message).when(prediction == 0, low_message)
