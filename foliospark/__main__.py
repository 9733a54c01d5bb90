import logging

from foliospark.cli import main

logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
logging.getLogger("foliospark").setLevel(logging.INFO)
main()
