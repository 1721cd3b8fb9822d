SELECT * FROM resource_ind
