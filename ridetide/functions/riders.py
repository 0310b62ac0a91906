"""Rider classification and the threshold for unmapped rider labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetide.functions.columns import any_of, first_match

CASUAL = "casual"
REGISTERED = "registered"
OTHER = "other"
RIDER_CLASSES = (CASUAL, REGISTERED, OTHER)

# Keywords that map a rider label to a class. Earlier classes take precedence.
RIDER_CLASS_KEYWORDS = {
    CASUAL: ("casual",),
    REGISTERED: ("member", "registered", "subscriber"),
}

# Maximum fraction of a file's rides that may have an unmapped rider label.
MAX_UNMAPPED_RIDER_RATIO = 0.05


def rider_class(label: Column) -> Column:
    """Map a label to ``casual``, ``registered`` or ``other`` by case-insensitive keyword match."""
    text = F.lower(label)
    cases = (
        (any_of(map(text.contains, keywords)), name)
        for name, keywords in RIDER_CLASS_KEYWORDS.items()
    )
    return first_match(cases, OTHER)
