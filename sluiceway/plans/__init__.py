"""Tables, jobs and reports specific to the utility, with one package per business domain."""
