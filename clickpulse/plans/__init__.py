"""Jobs built from the operators: the batch job, publishing and exports."""
