"""Registry of all query functions, for lookup by name."""

import inspect

from swabwise.plans import (
    analysis,
    features,
    loading,
    modelling,
    replays,
    studies,
    triage,
)

QUERIES = {
    name: function
    for module in (loading, analysis, features, modelling, studies, triage, replays)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
