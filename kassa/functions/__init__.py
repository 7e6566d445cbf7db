"""Column-level building blocks: cell typing, time parsing, money and labels."""
