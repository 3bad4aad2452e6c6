"""Exceptions that jobs raise for data errors."""


class GraphDataError(ValueError):
    """The requested result cannot be computed from the data."""


class MalformedInputError(GraphDataError):
    """A text file loaded in strict mode contains malformed lines."""


class NegativeCycleError(GraphDataError):
    """A cycle of negative total cost can be reached, so no path is cheapest."""


class CycleError(GraphDataError):
    """A graph that must be acyclic contains a cycle."""


class ValidationError(GraphDataError):
    """An output table failed post-write validation."""
