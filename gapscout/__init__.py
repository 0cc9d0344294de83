"""Find under-served areas that are similar to those where a business category performs well."""

__version__ = "0.1.0"
