"""DataFrame operators: record checks, CSV binding, messages, conforming, ordered prefix maxima, medians, sinks."""
