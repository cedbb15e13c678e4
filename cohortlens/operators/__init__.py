"""Study operators: lazy DataFrame transformations evaluated at a StudyClock."""
