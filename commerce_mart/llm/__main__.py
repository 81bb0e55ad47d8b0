from commerce_mart.cli import main
from commerce_mart.llm import jobs
from commerce_mart.plans.catalogue import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
