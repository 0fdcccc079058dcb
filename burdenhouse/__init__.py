"""A Spark data warehouse of deaths by disease and the fraction attributable to risk factors."""
