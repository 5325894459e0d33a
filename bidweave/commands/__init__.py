"""CLI subcommands. Each handler's docstring is used as its help text; defaults are shown in parentheses."""
