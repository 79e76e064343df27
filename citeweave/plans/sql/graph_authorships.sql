select * from graph_authorships
