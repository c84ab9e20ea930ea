-- uses: routed_catalogs
SELECT dataset, ano, route, len(resources)::INT AS n_resources FROM routed_catalogs
