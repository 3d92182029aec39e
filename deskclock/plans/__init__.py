"""Pipeline plans that compose the relations as a single lazy plan or as materialized layers."""
