"""DataFrame-to-DataFrame operators: cells, model application, weight fitting, mining,
lattice profiles, measures of saved tables and label merges."""
