select * from as_of
