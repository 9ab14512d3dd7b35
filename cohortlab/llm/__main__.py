from cohortlab import catalog, cli
from cohortlab.llm import queries

if __name__ == "__main__":
    cli.main(queries=catalog.get_module_queries(queries))
