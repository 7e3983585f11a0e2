from boxreel.cli import main
from boxreel.llm import jobs

main(modules=[jobs])
